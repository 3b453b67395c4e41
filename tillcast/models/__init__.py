"""Train regressors for all tenants in one Spark job and score data with stored models."""
