"""Exam results by student, subject and country."""
