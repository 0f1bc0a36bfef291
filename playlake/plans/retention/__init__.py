"""Viewer drop-off and rewatch analysis along the media timeline."""
