"""The star schema on Parquet folders, and the reject-file and validation-record outputs."""
