"""Shared timelines, reports and refresh jobs."""
