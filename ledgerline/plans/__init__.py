"""Reports and end-to-end batch jobs over the card-banking tables."""
