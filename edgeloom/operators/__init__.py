"""DataFrame operators for building, validating, decoding and updating graphs."""
