"""Audience analytics from play events: visitor tables, sessions, retention and reach."""
