"""Predictive models trained on the service desk's historical tickets and applied to later ones."""
