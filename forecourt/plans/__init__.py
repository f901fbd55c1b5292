"""DataFrame transformations that build the dealer's tables. This package does not publish output."""
