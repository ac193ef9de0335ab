"""Readers of the purchase topic and landed files, and the payload decoders."""
