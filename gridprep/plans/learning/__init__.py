"""Machine learning jobs for profiles and prices."""
