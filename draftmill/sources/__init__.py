"""Sources and sinks: input tables, pages, documents, CSV, the lake, the warehouse and databases."""
