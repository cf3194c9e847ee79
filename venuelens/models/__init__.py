"""ALS, truncated SVD and text-based star rating models, with scoring and evaluation."""
