"""Sketches and sampling for approximate queries with bounded memory and documented error."""
