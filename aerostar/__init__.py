"""Star-schema ETL and analytics for delivered flight and passenger files, on Spark."""
