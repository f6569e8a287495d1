"""Jobs for cost and price analysis."""
