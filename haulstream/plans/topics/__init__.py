"""Topic maintenance jobs: archiving, migrations and audits."""
