"""Models for identity matching, imputing missing values and predicting who is likely to qualify."""
