"""Jobs for hourly load and resource adequacy."""
