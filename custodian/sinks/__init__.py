"""Writers: partitioned JSON, CSV and Parquet folders, sized output, named tables."""
