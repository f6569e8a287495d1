"""Jobs that apply the pair sum to whole tables."""
