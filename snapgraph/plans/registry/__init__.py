"""Loading, validation and rollups of exports, and the CSV files uploaded by offices."""
