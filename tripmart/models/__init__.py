"""Models trained on historical trips and evaluated on later ones."""
