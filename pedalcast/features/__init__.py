"""Model features and the statistics used to impute, scale and encode them."""
