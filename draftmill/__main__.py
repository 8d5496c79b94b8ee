from draftmill.cli import main

main()
