"""Writers for atomically published datasets and spreadsheet files."""
