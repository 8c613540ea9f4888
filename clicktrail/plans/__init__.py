"""The jobs: normalisation, documents, graph, analytics, audits and exports."""
