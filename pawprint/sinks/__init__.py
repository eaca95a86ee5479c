"""Writers: staged batches, table snapshots, quarantines, audits and report files."""
