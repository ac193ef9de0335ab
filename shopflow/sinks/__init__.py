"""Payload encoders and the destinations that purchases fan out to."""
