"""Data sources and table definitions: files, declared schemas and recorded deliveries."""
