"""Models trained on the stored tables to impute missing values and detect patterns that counts cannot reveal."""
