"""DataFrame transformations, each of which processes all tenants at once."""
