"""Business logic for each dataset, expressed as DataFrame transformations."""
