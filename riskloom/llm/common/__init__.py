"""Shared corpus utilities: Arrow tasks, text buffers, packed shuffles and connected components."""
