-- uses: football_benchmarks
SELECT * FROM football_benchmarks
