"""Sketch-based approximations with documented error bounds."""
