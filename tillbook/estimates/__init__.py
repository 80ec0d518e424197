"""Approximate aggregations using bounded-size sketches, for when exact ones are too expensive."""
