"""Composed jobs: panels, declared tables, checks, reports and studies."""
