"""Models trained on the catalog to impute missing values and prioritize the next crawl."""
