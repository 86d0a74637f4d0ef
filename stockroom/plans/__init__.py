"""Published models, reports and jobs built from the raw feeds."""
