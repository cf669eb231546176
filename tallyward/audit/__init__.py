"""Reports and detections over the login, query and access logs."""
