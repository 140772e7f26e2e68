"""Training-data operators: near-duplicate removal, quality, mixing, packing, search and extraction."""
