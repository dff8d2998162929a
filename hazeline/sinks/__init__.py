"""Writers for tables, reports, map layers and CSV exports."""
