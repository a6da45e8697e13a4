"""Writers: dated table snapshots and the report text file."""
