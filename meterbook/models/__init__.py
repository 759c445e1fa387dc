"""Models trained on valid trips and used to score other trips."""
