"""DataFrame operators of the rating job; each works on batch and streaming input."""
