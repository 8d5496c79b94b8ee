"""Feed ingestion: extraction, cleaning, landing in the lake and staging."""
