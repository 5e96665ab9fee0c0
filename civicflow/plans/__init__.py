"""The service-request data flow: extract, normalise, clean, warehouse, report."""
