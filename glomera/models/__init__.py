"""Training, scoring and explanation of the tree models used for screening."""
