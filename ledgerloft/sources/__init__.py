"""Data I/O: explicit schemas, CSV files, versioned tables and exports."""
