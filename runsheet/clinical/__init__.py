"""Clinical measures and reviews: pain, cardiac and stroke care, vital signs, procedures."""
