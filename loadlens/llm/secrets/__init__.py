"""Secret detection in text using regex patterns and entropy estimates. See `scan`."""
