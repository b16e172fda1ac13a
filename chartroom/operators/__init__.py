"""Domain logic implemented as DataFrame transformations, independent of storage paths."""
