"""Small linear models, trained with Spark ML on masked or tokenized data only."""
