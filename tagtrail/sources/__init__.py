"""Sources and sinks: input feeds, Parquet and database tables, and CSV and XML exports."""
