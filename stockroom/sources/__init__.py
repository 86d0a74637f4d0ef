"""Raw feed schemas, landed-file loading and table storage."""
