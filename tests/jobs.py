"""Name to job, for the tests (the same jobs the package exposes)."""

from fieldwork.plans import audits, daily, history, intake, landing, people, runs, streams

JOBS = {
    name: getattr(module, name)
    for module in (audits, daily, history, intake, landing, people, runs, streams)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name)) and getattr(getattr(module, name), "__module__", "") == module.__name__
}
