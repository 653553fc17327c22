"""Output storage: catalog tables, intermediate files and multi-table releases."""
