from tallyhound.cli import main

main()
