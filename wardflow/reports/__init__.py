"""Reports implemented as DataFrame transformations. Inputs may be raw or validated tables."""
