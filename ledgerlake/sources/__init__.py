"""Feed scans, the partitioned lake store and CSV export."""
