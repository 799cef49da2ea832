"""Domain logic as DataFrame transformations. Plans write only temporary tables."""
