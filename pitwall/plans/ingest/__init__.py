"""Jobs that ingest deliveries into the warehouse and maintain its layers."""
