"""Jobs over the report schema, composed from :mod:`tonnage.operators`."""
