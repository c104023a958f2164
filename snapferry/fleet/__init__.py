"""The data model: accounts, companies, devices ("controllers") and access grants ("assignments").

These modules say what each source row becomes in the target. They build plans and run nothing.
"""
