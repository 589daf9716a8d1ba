"""Models that are trained on earlier trips and applied to later ones."""
