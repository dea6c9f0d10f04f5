"""Historical and current state of credentials, schemas and attestations."""
