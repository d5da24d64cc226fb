"""Reading and writing the model's tables, raw uploads, CSV exports and the SQL catalog."""
