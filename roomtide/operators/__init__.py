"""DataFrame transformations. None of them read the system clock or write to the data lake."""
