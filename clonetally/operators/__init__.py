"""DataFrame transformations. Each processes all samples at once and publishes no output."""
